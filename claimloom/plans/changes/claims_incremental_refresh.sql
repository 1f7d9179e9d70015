-- Claims as a full refresh would give them once the log is merged into the invoices.
WITH merged AS ${invoices_merge_changes}
SELECT * FROM (WITH invoices AS (SELECT * FROM merged) SELECT * FROM ${claims})
