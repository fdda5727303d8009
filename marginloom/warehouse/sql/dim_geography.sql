WITH zoned AS (SELECT * REPLACE ({{whole: shipping_zone; INT}} AS shipping_zone) FROM raw_geography)
SELECT state_code AS geography_key, state_code, state_name, census_region, census_division,
       shipping_zone,
       if(shipping_zone <= 3, 'Near (Z2-Z3)', if(shipping_zone <= 5, 'Mid (Z4-Z5)', 'Far (Z6-Z8)'))
           AS shipping_zone_band,
       {{decimal: population_millions; 6}} AS population_millions,
       {{boolean: has_state_sales_tax}} AS has_state_sales_tax,
       {{decimal: nexus_threshold_usd; 12}} AS nexus_threshold_usd
FROM zoned
