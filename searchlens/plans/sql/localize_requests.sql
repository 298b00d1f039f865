SELECT *, timezone('America/New_York', timezone('UTC', event_timestamp)) AS event_timestamp_et,
       timezone('America/Los_Angeles', timezone('UTC', event_timestamp)) AS event_timestamp_pt,
       CAST(timezone('America/New_York', timezone('UTC', event_timestamp)) AS DATE) AS business_day_et
FROM req
