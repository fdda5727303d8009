WITH paid(acquisition_channel, kind, acquires) AS (
    VALUES ('Search Ads', 'Paid Prospecting', true),
           ('Social Prospecting', 'Paid Prospecting', true),
           ('Video Ads', 'Paid Prospecting', true),
           ('Social Retargeting', 'Paid Retargeting', false),
           ('Affiliate', 'Affiliate', true)
)
SELECT DISTINCT acquisition_channel AS channel_key, acquisition_channel AS channel_name,
       coalesce(kind, 'Owned') AS channel_type,
       coalesce(acquires, false) AS is_paid_acquisition,
       kind IS NOT NULL AS is_variable_cost
FROM conform_orders LEFT JOIN paid USING (acquisition_channel)
WHERE acquisition_channel IS NOT NULL
