SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY _ingested_at DESC NULLS LAST,
    transaction_id ASC NULLS FIRST, customer_id ASC NULLS FIRST, amount ASC NULLS FIRST,
    currency ASC NULLS FIRST, payment_method ASC NULLS FIRST, transaction_date ASC NULLS FIRST,
    status ASC NULLS FIRST, source_bank ASC NULLS FIRST, transaction_type ASC NULLS FIRST,
    _source_file ASC NULLS FIRST, _ingested_at ASC NULLS FIRST) AS _rn
  FROM bank_transactions) AS d
WHERE _rn = 1
