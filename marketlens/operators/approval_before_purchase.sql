-- Order rows approved strictly before purchase.
SELECT order_id, purchase_timestamp, approved_at FROM shop_orders WHERE approved_at < purchase_timestamp
