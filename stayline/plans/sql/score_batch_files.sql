-- Every uploaded record with its verdict, its reasons and its rank within the file.
SELECT record_id, batch_id, customer_id, churn_probability, risk_tier,
    coalesce(sentences[1], '') AS reason_1, coalesce(sentences[2], '') AS reason_2,
    coalesce(sentences[3], '') AS reason_3, model_version,
    row_number() OVER (PARTITION BY batch_id ORDER BY churn_probability DESC, record_id) AS risk_rank
FROM {{scored_records}} JOIN {{reason_codes}} USING (record_id)
