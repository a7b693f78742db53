-- Order lines with a non-positive price or negative freight.
SELECT order_id, product_id, price, freight_value FROM order_items WHERE price <= 0 OR freight_value < 0
