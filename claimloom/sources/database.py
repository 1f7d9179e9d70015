"""Read and write relational database tables over JDBC."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StringType

from claimloom.sources.stores import Check, Store, accept_any

# JDBC options for range-partitioned reads, in lower case to match the normalized option names.
_RANGE_OPTIONS = ("partitioncolumn", "lowerbound", "upperbound")


class JdbcStore(Store):
    """A JDBC store with batched writes and parallel reads, range-partitioned on the first integer or string column.

    `options` are Spark's JDBC options: `url`, `user`, `password` and so on. They override this class's defaults
    and never appear in this library's logs or error messages. `connections` limits the number of
    connections per read or write, unless the options specify `numPartitions`.
    """

    def __init__(
        self, spark: SparkSession, options: Mapping[str, str], connections: int = 32
    ):
        if "url" not in options:
            raise ValueError("the JDBC options lack a url")
        super().__init__(spark)
        defaults = {
            "fetchsize": 10000,
            "batchsize": 10000,
            "prefertimestampntz": "true",
            "numpartitions": connections,
        }
        # Spark's option names are case-insensitive. JDBC driver options keep their original case.
        spark_option_names = {*defaults, *_RANGE_OPTIONS}
        overrides = {
            name.lower() if name.lower() in spark_option_names else name: value
            for name, value in options.items()
        }
        self._options = {
            name: str(value) for name, value in (defaults | overrides).items()
        }
        self._ranges = {
            name: self._options.pop(name)
            for name in _RANGE_OPTIONS
            if name in self._options
        }

    @property
    def address(self) -> tuple[str, int]:
        return "jdbc", hash(self._options["url"])

    def has(self, name: str) -> bool:
        exists_sql = f"SELECT table_name FROM information_schema.tables WHERE lower(table_name) = lower('{name}')"
        return not self._query(query=exists_sql).isEmpty()

    def load(self, name: str) -> DataFrame:
        df = self._query(dbtable=name)
        if "partitioncolumn" in self._ranges:
            return self._by_bounds(name, self._ranges["partitioncolumn"])
        for field in df.schema:
            if isinstance(field.dataType, IntegralType):
                return self._by_bounds(name, field.name)
            if isinstance(field.dataType, StringType):
                return self._by_text_ranges(name, field.name)
        return df

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        rows.write.format("jdbc").options(**self._options | {"dbtable": name}).mode(
            "overwrite"
        ).save()
        return self.load(name)

    def publish(
        self, name: str, rows: DataFrame, check: Check = accept_any
    ) -> DataFrame:
        """Overwrite the table, then validate it. Spark cannot swap JDBC tables, so a failed check has no rollback."""
        written_df = self.replace(name, rows)
        check(written_df)
        return written_df

    def _by_bounds(self, name: str, column: str) -> DataFrame:
        """Read the table partitioned into equal-width ranges of `column`."""
        range_options = {"partitioncolumn": column} | self._ranges
        if len(range_options) < len(_RANGE_OPTIONS):
            low, high = self._query(
                query=f"SELECT min({column}) AS low, max({column}) AS high FROM {name}"
            ).first()
            range_options = (
                {}
                if low == high
                else {"lowerbound": str(low), "upperbound": str(high)} | range_options
            )
        return self._query(dbtable=name, **range_options)

    def _by_text_ranges(self, name: str, column: str) -> DataFrame:
        """Read the table partitioned by quantiles of a string column. The database computes and compares the bounds."""
        ntile_expr = f"ntile({self._options['numpartitions']}) OVER (ORDER BY {column})"
        ntile_sql = f"SELECT {column} AS bound, {ntile_expr} AS tile FROM {name} WHERE {column} IS NOT NULL"
        lower_bounds = sorted(
            self._query(
                query=f"SELECT tile, min(bound) AS low FROM ({ntile_sql}) t GROUP BY tile"
            ).collect()
        )
        # Literal escaping varies by database, so skip bounds that would need it. This only merges adjacent partitions.
        bounds = [
            f"'{bound}'"
            for _, bound in lower_bounds[1:]
            if bound.isprintable() and not set(bound) & set("'\\")
        ]
        if not bounds:
            return self._query(dbtable=name)
        inner_predicates = [
            f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
        ]
        predicates = [
            f"({column} < {bounds[0]} OR {column} IS NULL)",
            *inner_predicates,
            f"{column} >= {bounds[-1]}",
        ]
        return self.spark.read.jdbc(
            self._options["url"], name, predicates=predicates, properties=self._options
        )

    def _query(self, **options) -> DataFrame:
        return self.spark.read.format("jdbc").options(**self._options | options).load()
