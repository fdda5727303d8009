WITH refunds AS (
    SELECT (SELECT ifnull(sum(refund_amount), 0) FROM quarantine_returns) AS orphaned,
           (SELECT ifnull(sum(refund_amount), 0) FROM fct_order_lines) AS kept
), counts(test_name, failures, observed_share) AS (
    SELECT 'header_totals', count(*), NULL::DOUBLE FROM check_header_totals WHERE line_count > 0
    UNION ALL SELECT 'returns_plausible', count(*), NULL FROM check_returns_plausible
    UNION ALL SELECT 'version_overlaps', count(*), NULL FROM check_version_overlaps
    UNION ALL SELECT 'negative_ad_spend', count(*), NULL FROM fct_ad_spend WHERE spend < 0
    UNION ALL
    SELECT 'revenue_waterfall',
           count(*) FILTER (abs(gross_revenue - discount - discounted_revenue) > 0.01)
               + count(*) FILTER (abs(discounted_revenue - refund_amount - net_revenue) > 0.01),
           NULL
    FROM fct_order_lines
    UNION ALL
    SELECT 'orphan_share', if({{ratio: orphaned; orphaned + kept}} > 0.02, 1, 0),
           {{ratio: orphaned; orphaned + kept}}
    FROM refunds
)
SELECT *, if(failures = 0, 'pass', if(test_name = 'orphan_share', 'warn', 'fail')) AS status
FROM counts
