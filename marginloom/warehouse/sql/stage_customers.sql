SELECT customer_key,
       lower(trim(c.email, ' ')) AS email,
       md5(lower(trim(c.email, ' '))) AS email_hash,
       trim(first_name, ' ') AS first_name,
       trim(last_name, ' ') AS last_name,
       {{code: state_code}} AS state_code_raw,
       acquisition_channel,
       {{date: first_order_date}} AS reported_first_order_date
FROM raw_customers c
