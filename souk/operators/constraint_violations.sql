-- Reference SQL (DuckDB): every broken column rule of the rows to load.
SELECT 'vendors' AS table_name, id, 'id' AS column_name, 'not_null' AS rule FROM clean_vendors WHERE id IS NULL
UNION ALL
SELECT 'vendors' AS table_name, id, 'name' AS column_name, 'not_null' AS rule FROM clean_vendors WHERE name IS NULL
UNION ALL
SELECT 'vendors' AS table_name, id, 'name' AS column_name, 'max_length' AS rule FROM clean_vendors WHERE length(name) > 200
UNION ALL
SELECT 'vendors' AS table_name, id, 'email' AS column_name, 'not_null' AS rule FROM clean_vendors WHERE email IS NULL
UNION ALL
SELECT 'vendors' AS table_name, id, 'email' AS column_name, 'max_length' AS rule FROM clean_vendors WHERE length(email) > 200
UNION ALL
SELECT 'vendors' AS table_name, id, 'city' AS column_name, 'max_length' AS rule FROM clean_vendors WHERE length(city) > 100
UNION ALL
SELECT 'vendors' AS table_name, id, 'rating' AS column_name, 'type' AS rule FROM clean_vendors WHERE rating IS NOT NULL AND (TRY_CAST(rating AS DECIMAL(3,2))) IS NULL
UNION ALL
SELECT 'vendors' AS table_name, id, 'rating' AS column_name, 'range' AS rule FROM clean_vendors WHERE (TRY_CAST(rating AS DECIMAL(3,2))) < 0
UNION ALL
SELECT 'vendors' AS table_name, id, 'rating' AS column_name, 'range' AS rule FROM clean_vendors WHERE (TRY_CAST(rating AS DECIMAL(3,2))) > 5
UNION ALL
SELECT 'vendors' AS table_name, id, 'joined_date' AS column_name, 'not_null' AS rule FROM clean_vendors WHERE joined_date IS NULL
UNION ALL
SELECT 'vendors' AS table_name, id, 'joined_date' AS column_name, 'type' AS rule FROM clean_vendors WHERE joined_date IS NOT NULL AND (CASE WHEN regexp_full_match(joined_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(joined_date AS DATE) END) IS NULL
UNION ALL
SELECT 'products' AS table_name, id, 'id' AS column_name, 'not_null' AS rule FROM clean_products WHERE id IS NULL
UNION ALL
SELECT 'products' AS table_name, id, 'name' AS column_name, 'not_null' AS rule FROM clean_products WHERE name IS NULL
UNION ALL
SELECT 'products' AS table_name, id, 'name' AS column_name, 'max_length' AS rule FROM clean_products WHERE length(name) > 300
UNION ALL
SELECT 'products' AS table_name, id, 'category' AS column_name, 'not_null' AS rule FROM clean_products WHERE category IS NULL
UNION ALL
SELECT 'products' AS table_name, id, 'category' AS column_name, 'max_length' AS rule FROM clean_products WHERE length(category) > 100
UNION ALL
SELECT 'products' AS table_name, id, 'price' AS column_name, 'not_null' AS rule FROM clean_products WHERE price IS NULL
UNION ALL
SELECT 'products' AS table_name, id, 'price' AS column_name, 'type' AS rule FROM clean_products WHERE price IS NOT NULL AND (TRY_CAST(price AS DECIMAL(10,2))) IS NULL
UNION ALL
SELECT 'products' AS table_name, id, 'price' AS column_name, 'range' AS rule FROM clean_products WHERE (TRY_CAST(price AS DECIMAL(10,2))) < 0
UNION ALL
SELECT 'products' AS table_name, id, 'vendor_id' AS column_name, 'not_null' AS rule FROM clean_products WHERE vendor_id IS NULL
UNION ALL
SELECT 'products' AS table_name, id, 'stock' AS column_name, 'not_null' AS rule FROM clean_products WHERE stock IS NULL
UNION ALL
SELECT 'products' AS table_name, id, 'stock' AS column_name, 'range' AS rule FROM clean_products WHERE (stock) < 0
UNION ALL
SELECT 'customers' AS table_name, id, 'id' AS column_name, 'not_null' AS rule FROM clean_customers WHERE id IS NULL
UNION ALL
SELECT 'customers' AS table_name, id, 'name' AS column_name, 'not_null' AS rule FROM clean_customers WHERE name IS NULL
UNION ALL
SELECT 'customers' AS table_name, id, 'name' AS column_name, 'max_length' AS rule FROM clean_customers WHERE length(name) > 200
UNION ALL
SELECT 'customers' AS table_name, id, 'email' AS column_name, 'not_null' AS rule FROM clean_customers WHERE email IS NULL
UNION ALL
SELECT 'customers' AS table_name, id, 'email' AS column_name, 'max_length' AS rule FROM clean_customers WHERE length(email) > 200
UNION ALL
SELECT 'customers' AS table_name, id, 'city' AS column_name, 'max_length' AS rule FROM clean_customers WHERE length(city) > 100
UNION ALL
SELECT 'customers' AS table_name, id, 'joined_date' AS column_name, 'not_null' AS rule FROM clean_customers WHERE joined_date IS NULL
UNION ALL
SELECT 'customers' AS table_name, id, 'joined_date' AS column_name, 'type' AS rule FROM clean_customers WHERE joined_date IS NOT NULL AND (CASE WHEN regexp_full_match(joined_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(joined_date AS DATE) END) IS NULL
UNION ALL
SELECT 'orders' AS table_name, id, 'id' AS column_name, 'not_null' AS rule FROM clean_orders WHERE id IS NULL
UNION ALL
SELECT 'orders' AS table_name, id, 'customer_id' AS column_name, 'not_null' AS rule FROM clean_orders WHERE customer_id IS NULL
UNION ALL
SELECT 'orders' AS table_name, id, 'vendor_id' AS column_name, 'not_null' AS rule FROM clean_orders WHERE vendor_id IS NULL
UNION ALL
SELECT 'orders' AS table_name, id, 'order_date' AS column_name, 'not_null' AS rule FROM clean_orders WHERE order_date IS NULL
UNION ALL
SELECT 'orders' AS table_name, id, 'status' AS column_name, 'not_null' AS rule FROM clean_orders WHERE status IS NULL
UNION ALL
SELECT 'orders' AS table_name, id, 'status' AS column_name, 'max_length' AS rule FROM clean_orders WHERE length(status) > 30
UNION ALL
SELECT 'orders' AS table_name, id, 'status' AS column_name, 'allowed' AS rule FROM clean_orders WHERE (status) NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled')
UNION ALL
SELECT 'orders' AS table_name, id, 'total_amount' AS column_name, 'not_null' AS rule FROM clean_orders WHERE total_amount IS NULL
UNION ALL
SELECT 'orders' AS table_name, id, 'total_amount' AS column_name, 'type' AS rule FROM clean_orders WHERE total_amount IS NOT NULL AND (TRY_CAST(total_amount AS DECIMAL(12,2))) IS NULL
UNION ALL
SELECT 'orders' AS table_name, id, 'total_amount' AS column_name, 'range' AS rule FROM clean_orders WHERE (TRY_CAST(total_amount AS DECIMAL(12,2))) < 0
UNION ALL
SELECT 'order_items' AS table_name, id, 'id' AS column_name, 'not_null' AS rule FROM raw_order_items WHERE id IS NULL
UNION ALL
SELECT 'order_items' AS table_name, id, 'order_id' AS column_name, 'not_null' AS rule FROM raw_order_items WHERE order_id IS NULL
UNION ALL
SELECT 'order_items' AS table_name, id, 'product_id' AS column_name, 'not_null' AS rule FROM raw_order_items WHERE product_id IS NULL
UNION ALL
SELECT 'order_items' AS table_name, id, 'quantity' AS column_name, 'not_null' AS rule FROM raw_order_items WHERE quantity IS NULL
UNION ALL
SELECT 'order_items' AS table_name, id, 'quantity' AS column_name, 'range' AS rule FROM raw_order_items WHERE (quantity) < 1
UNION ALL
SELECT 'order_items' AS table_name, id, 'unit_price' AS column_name, 'not_null' AS rule FROM raw_order_items WHERE unit_price IS NULL
UNION ALL
SELECT 'order_items' AS table_name, id, 'unit_price' AS column_name, 'range' AS rule FROM raw_order_items WHERE (unit_price) < 0
UNION ALL
SELECT 'order_items' AS table_name, id, 'subtotal' AS column_name, 'not_null' AS rule FROM raw_order_items WHERE subtotal IS NULL
UNION ALL
SELECT 'order_items' AS table_name, id, 'subtotal' AS column_name, 'range' AS rule FROM raw_order_items WHERE (subtotal) < 0
UNION ALL
SELECT 'payments' AS table_name, id, 'id' AS column_name, 'not_null' AS rule FROM clean_payments WHERE id IS NULL
UNION ALL
SELECT 'payments' AS table_name, id, 'order_id' AS column_name, 'not_null' AS rule FROM clean_payments WHERE order_id IS NULL
UNION ALL
SELECT 'payments' AS table_name, id, 'method' AS column_name, 'not_null' AS rule FROM clean_payments WHERE method IS NULL
UNION ALL
SELECT 'payments' AS table_name, id, 'method' AS column_name, 'max_length' AS rule FROM clean_payments WHERE length(method) > 50
UNION ALL
SELECT 'payments' AS table_name, id, 'method' AS column_name, 'allowed' AS rule FROM clean_payments WHERE (method) NOT IN ('credit_card', 'debit_card', 'upi', 'net_banking', 'wallet', 'cod')
UNION ALL
SELECT 'payments' AS table_name, id, 'status' AS column_name, 'not_null' AS rule FROM clean_payments WHERE status IS NULL
UNION ALL
SELECT 'payments' AS table_name, id, 'status' AS column_name, 'max_length' AS rule FROM clean_payments WHERE length(status) > 30
UNION ALL
SELECT 'payments' AS table_name, id, 'status' AS column_name, 'allowed' AS rule FROM clean_payments WHERE (status) NOT IN ('pending', 'completed', 'failed', 'refunded')
UNION ALL
SELECT 'payments' AS table_name, id, 'amount' AS column_name, 'not_null' AS rule FROM clean_payments WHERE amount IS NULL
UNION ALL
SELECT 'payments' AS table_name, id, 'amount' AS column_name, 'type' AS rule FROM clean_payments WHERE amount IS NOT NULL AND (TRY_CAST(amount AS DECIMAL(12,2))) IS NULL
UNION ALL
SELECT 'payments' AS table_name, id, 'amount' AS column_name, 'range' AS rule FROM clean_payments WHERE (TRY_CAST(amount AS DECIMAL(12,2))) < 0
UNION ALL
SELECT 'payments' AS table_name, id, 'payment_date' AS column_name, 'not_null' AS rule FROM clean_payments WHERE payment_date IS NULL
