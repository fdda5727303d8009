WITH shares AS (
    SELECT *, unnest(['product', 'delivery', 'advertising', 'total']) AS driver,
           unnest([1 - cm1_margin, cm1_margin - cm2_margin, cm2_margin - cm3_margin,
                   1 - cm3_margin]) AS share
    FROM yearly_trend
)
SELECT driver, a.cal_year AS from_year, z.cal_year AS to_year,
       a.share AS share_first, z.share AS share_last, a.share - z.share AS effect_pts,
       round(effect_pts * z.net_revenue) AS effect_usd,
       if(driver = 'total', round(a.cm3_margin * z.net_revenue), NULL) AS cm3_at_prior_margin,
       if(driver = 'total',
          {{quotient: z.unit_cost_ratio - a.unit_cost_ratio; a.unit_cost_ratio; 4}}, NULL)
           AS unit_cost_inflation
FROM shares a JOIN shares z USING (driver)
WHERE a.cal_year = (SELECT min(cal_year) FROM shares)
  AND z.cal_year = (SELECT max(cal_year) FROM shares)
