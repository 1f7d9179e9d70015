"""Render the dashboard as a self-contained static HTML page with no JavaScript."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from html import escape
from importlib.resources import files

from pyspark.sql import Row

_UNITS = {"T": 10**12, "B": 10**9, "M": 10**6, "K": 10**3}


def render_page(panels: Mapping[str, Sequence[Row]]) -> str:
    """Render the page from a mapping of panel questions to `dashboard_figures` rows, preserving their order."""
    style = files(__package__).joinpath("page.css").read_text(encoding="utf-8")
    sections = "\n".join(
        _render_panel(question, bars) for question, bars in panels.items()
    )
    return (
        '<!DOCTYPE html>\n<html lang="en"><head><meta charset="utf-8"/>'
        '<meta name="viewport" content="width=device-width, initial-scale=1"/>'
        f"<title>Claims</title><style>\n{style}</style></head>\n"
        f"<body><h1>Claims</h1>{_render_headline([bar for bars in panels.values() for bar in bars])}\n"
        f"<main>\n{sections}\n</main></body></html>\n"
    )


def _format_compact(number: Decimal | int) -> str:
    for suffix, scale in _UNITS.items():
        if abs(number) >= scale:
            return f"{number / scale:,.1f}{suffix}"
    return f"{number:,.0f}"


def _render_headline(bars: Sequence[Row]) -> str:
    claimed, unmatched = (
        [bar for bar in bars if bar.panel == panel] for panel in ("service", "lost")
    )
    tiles = {
        "Amount claimed": sum(bar.amount for bar in claimed),
        "Invoices in claims": sum(bar.records for bar in claimed),
        "Amount that never reaches claims": sum(bar.amount for bar in unmatched),
    }
    return (
        "<dl>"
        + "".join(
            f"<div><dt>{name}</dt><dd>{_format_compact(n)}</dd></div>"
            for name, n in tiles.items()
        )
        + "</dl>"
    )


def _bar_length(bar: Row, bars: Sequence[Row]) -> str:
    return (
        f"{bar.amount / max(other.amount for other in bars):.1%}"
        if bar.amount > 0
        else "0"
    )


def _render_table(bars: Sequence[Row]) -> str:
    count_label = "Lines" if bars[0].panel == "item" else "Invoices"
    rows = [
        f'<tr><th scope="row">{escape(bar.label)}</th>'
        f'<td class="plot"><div class="bar" style="width:{_bar_length(bar, bars)}"></div></td>'
        f'<td title="{bar.amount:,}">{_format_compact(bar.amount)}</td>'
        f"<td>{bar.share or 0:.1%}</td><td>{bar.records:,}</td></tr>"
        for bar in bars
    ]
    header_row = f"<tr><td></td><td></td><th>Amount</th><th>Share</th><th>{count_label}</th></tr>"
    return f"<table><thead>{header_row}</thead><tbody>{''.join(rows)}</tbody></table>"


def _render_timeline(bars: Sequence[Row]) -> str:
    months = [bar for bar in reversed(bars) if bar.label[0].isdigit()]
    if not months:
        return _render_table(bars)
    peak = max(months, key=lambda bar: bar.amount)
    columns = [
        f'<li tabindex="0"><span class="tip">{bar.label}: {bar.amount:,.0f} in {bar.records:,} invoices</span>'
        f"{_format_compact(bar.amount) if bar is peak else ''}"
        f'<div class="column" style="height:{_bar_length(bar, months)}"></div></li>'
        for bar in months
    ]
    return (
        f'<ol class="timeline">{"".join(columns)}</ol>'
        f'<p class="axis"><span>{months[0].label}</span><span>{months[-1].label}</span></p>'
        f"<details><summary>As a table</summary>{_render_table(bars)}</details>"
    )


def _render_panel(question: str, bars: Sequence[Row]) -> str:
    heading = f"<h2>{escape(question)}</h2>"
    if bars and bars[0].panel == "month":
        return f'<section class="wide">{heading}{_render_timeline(bars)}</section>'
    return f"<section>{heading}{_render_table(bars) if bars else '<p>Nothing to show.</p>'}</section>"
