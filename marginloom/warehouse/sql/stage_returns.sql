SELECT return_id,
       nullif(order_line_key, '') AS order_line_key,
       nullif(order_id, '') AS order_id,
       sku,
       {{date: original_order_date}} AS original_order_date,
       {{date: return_date}} AS return_date,
       {{whole: quantity_returned; INT}} AS quantity_returned,
       {{decimal: refund_amount; 12}} AS refund_amount,
       return_reason,
       {{decimal: return_shipping_cost; 10}} AS return_shipping_cost,
       {{decimal: restock_labor_cost; 10}} AS restock_labor_cost,
       {{boolean: restocked}} AS restocked,
       disposition,
       {{decimal: cogs_recovered; 12}} AS cogs_recovered
FROM raw_returns
