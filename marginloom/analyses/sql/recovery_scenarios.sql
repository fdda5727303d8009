WITH levers AS (
    SELECT units * (return_rate - 0.22) AS avoidable, avoidable * cost_per_return AS fixed,
           cm2, net_revenue,
           0.82 * (SELECT recoverable_gross FROM deep_discount_segment)
               - 0.18 * (SELECT ifnull(sum(orders * cm2_per_order), 0)
                         FROM zone_discount_matrix WHERE discount_band = '31%+') AS capped,
           (SELECT peer.cm3_margin * own.net_revenue - own.cm3
            FROM channel_scorecard own
            JOIN channel_scorecard peer ON peer.channel = 'Social Prospecting'
            WHERE own.channel = 'Affiliate') AS lifted
    FROM worst_skus_vs_rest
    WHERE segment = 'worst'
)
SELECT round(avoidable) AS avoidable_returns, round(fixed) AS return_fix_value,
       round(-cm2) AS delist_loss_ended, round(net_revenue) AS delist_revenue_lost,
       round(capped) AS discount_cap_value, round(lifted) AS channel_parity_value,
       round(fixed + capped + lifted) AS total_recovery,
       {{ratio: total_recovery; (SELECT cm3 FROM headline_waterfall)}} AS share_of_cm3
FROM levers
