--standalone
SELECT usage_date AS cost_date, database_name, schema_name, service_name, consumption_type, credits AS actual_credits,
       model_name AS embedding_model,
       CASE WHEN regexp_matches(tokens, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$')
            THEN TRY_CAST(TRY_CAST(trim(tokens) AS DECIMAL(38,0)) AS BIGINT) END AS token_count
FROM billing_daily
WHERE usage_date >= DATE '2024-04-01' AND usage_date < DATE '2025-04-01'
