-- The change that happened last to each invoice in the log.
SELECT * FROM invoice_changes
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
