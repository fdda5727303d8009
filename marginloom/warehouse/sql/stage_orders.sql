SELECT order_id,
       customer_key,
       {{whole: order_seq; INT}} AS order_seq,
       {{date: order_date}} AS order_date,
       {{boolean: is_first_order}} AS is_first_order_reported,
       {{code: state_code}} AS state_text,
       acquisition_channel,
       sales_channel,
       {{whole: shipping_zone; INT}} AS shipping_zone,
       {{decimal: order_gross_revenue; 12}} AS order_gross_revenue,
       {{decimal: order_net_revenue; 12}} AS order_net_revenue,
       {{whole: order_units; INT}} AS order_units,
       {{decimal: order_weight; 8}} AS order_billable_weight_lbs,
       {{decimal: shipping_revenue; 10}} AS shipping_revenue,
       {{decimal: shipping_cost; 10}} AS shipping_cost,
       {{decimal: sales_tax; 10}} AS sales_tax,
       {{decimal: payment_fee; 10}} AS payment_fee,
       {{decimal: pick_pack_cost; 10}} AS pick_pack_cost
FROM raw_orders
