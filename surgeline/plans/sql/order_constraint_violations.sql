-- Rows of products and shop_orders that break key, not-null, length or reference rules.
SELECT DISTINCT * FROM (
    SELECT 'products' AS table_name, product_id AS row_key, 'not_null:product_id' AS rule FROM products WHERE product_id IS NULL
    UNION ALL SELECT 'products', product_id, 'unique:product_id' FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
    UNION ALL SELECT 'products', product_id, 'not_null:name' FROM products WHERE name IS NULL
    UNION ALL SELECT 'products', product_id, 'length:name' FROM products WHERE length(name) > 255
    UNION ALL SELECT 'products', product_id, 'not_null:base_price' FROM products WHERE base_price IS NULL
    UNION ALL SELECT 'products', product_id, 'length:category' FROM products WHERE length(category) > 100
    UNION ALL SELECT 'shop_orders', order_id, 'not_null:order_id' FROM shop_orders WHERE order_id IS NULL
    UNION ALL SELECT 'shop_orders', order_id, 'unique:order_id' FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
    UNION ALL SELECT 'shop_orders', order_id, 'not_null:quantity' FROM shop_orders WHERE quantity IS NULL
    UNION ALL SELECT 'shop_orders', order_id, 'not_null:total_amount' FROM shop_orders WHERE total_amount IS NULL
    UNION ALL SELECT 'shop_orders', order_id, 'foreign_key:product_id' FROM shop_orders o
        WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = o.product_id)
)
