SELECT *, count(*) OVER (PARTITION BY invoice_linesid) AS copies
FROM ${claims}
QUALIFY row_number() OVER (
    PARTITION BY invoice_linesid
    ORDER BY coalesce(upper(trim(status, ' ')) = 'ACTIVE', false) DESC, parquetsid DESC NULLS LAST,
             status NULLS LAST, card_type NULLS LAST, mondayapi_id NULLS LAST, mondayapi_name NULLS LAST) = 1
