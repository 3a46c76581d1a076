-- Source-schema constraints checked on each dump.
SELECT DISTINCT * FROM (
SELECT CAST(dump_at AS DATE) AS dump_date, 'customers' AS "table", 'pk' AS rule, id FROM customer_dumps WHERE (CAST(dump_at AS DATE), id) IN (SELECT (CAST(dump_at AS DATE), id) FROM customer_dumps WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT CAST(dump_at AS DATE), 'customers', 'not_null', id FROM customer_dumps WHERE id IS NULL OR email IS NULL OR first_name IS NULL OR last_name IS NULL OR created_at IS NULL OR updated_at IS NULL
UNION ALL
SELECT CAST(dump_at AS DATE) AS dump_date, 'products' AS "table", 'pk' AS rule, id FROM product_dumps WHERE (CAST(dump_at AS DATE), id) IN (SELECT (CAST(dump_at AS DATE), id) FROM product_dumps WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT CAST(dump_at AS DATE), 'products', 'not_null', id FROM product_dumps WHERE id IS NULL OR name IS NULL OR category IS NULL OR price IS NULL OR created_at IS NULL OR updated_at IS NULL
UNION ALL
SELECT CAST(dump_at AS DATE) AS dump_date, 'orders' AS "table", 'pk' AS rule, id FROM order_dumps WHERE (CAST(dump_at AS DATE), id) IN (SELECT (CAST(dump_at AS DATE), id) FROM order_dumps WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT CAST(dump_at AS DATE), 'orders', 'not_null', id FROM order_dumps WHERE id IS NULL OR customer_id IS NULL OR status IS NULL OR total_amount IS NULL OR created_at IS NULL OR updated_at IS NULL
UNION ALL
SELECT CAST(dump_at AS DATE) AS dump_date, 'order_items' AS "table", 'pk' AS rule, id FROM order_item_dumps WHERE (CAST(dump_at AS DATE), id) IN (SELECT (CAST(dump_at AS DATE), id) FROM order_item_dumps WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT CAST(dump_at AS DATE), 'order_items', 'not_null', id FROM order_item_dumps WHERE id IS NULL OR order_id IS NULL OR product_id IS NULL OR quantity IS NULL OR unit_price IS NULL
UNION ALL
SELECT CAST(dump_at AS DATE) AS dump_date, 'payments' AS "table", 'pk' AS rule, id FROM payment_dumps WHERE (CAST(dump_at AS DATE), id) IN (SELECT (CAST(dump_at AS DATE), id) FROM payment_dumps WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT CAST(dump_at AS DATE), 'payments', 'not_null', id FROM payment_dumps WHERE id IS NULL OR order_id IS NULL OR payment_method IS NULL OR status IS NULL OR amount IS NULL OR created_at IS NULL OR updated_at IS NULL
UNION ALL
SELECT CAST(dump_at AS DATE), 'customers', 'email_unique', id FROM customer_dumps c WHERE email IS NOT NULL AND (SELECT count(*) FROM customer_dumps c2 WHERE CAST(c2.dump_at AS DATE) = CAST(c.dump_at AS DATE) AND c2.email = c.email) > 1
UNION ALL
SELECT CAST(dump_at AS DATE), 'order_items', 'pair_unique', id FROM order_item_dumps i WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND (SELECT count(*) FROM order_item_dumps i2 WHERE CAST(i2.dump_at AS DATE) = CAST(i.dump_at AS DATE) AND i2.order_id = i.order_id AND i2.product_id = i.product_id) > 1
UNION ALL
SELECT CAST(dump_at AS DATE), 'orders', 'fk_customer', id FROM order_dumps c WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_dumps p WHERE CAST(p.dump_at AS DATE) = CAST(c.dump_at AS DATE) AND p.id = c.customer_id)
UNION ALL
SELECT CAST(dump_at AS DATE), 'order_items', 'fk_order', id FROM order_item_dumps c WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_dumps p WHERE CAST(p.dump_at AS DATE) = CAST(c.dump_at AS DATE) AND p.id = c.order_id)
UNION ALL
SELECT CAST(dump_at AS DATE), 'order_items', 'fk_product', id FROM order_item_dumps c WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_dumps p WHERE CAST(p.dump_at AS DATE) = CAST(c.dump_at AS DATE) AND p.id = c.product_id)
UNION ALL
SELECT CAST(dump_at AS DATE), 'payments', 'fk_order', id FROM payment_dumps c WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_dumps p WHERE CAST(p.dump_at AS DATE) = CAST(c.dump_at AS DATE) AND p.id = c.order_id)
UNION ALL
SELECT CAST(dump_at AS DATE), 'products', 'money', id FROM product_dumps WHERE price < 0
UNION ALL
SELECT CAST(dump_at AS DATE), 'orders', 'money', id FROM order_dumps WHERE total_amount < 0
UNION ALL
SELECT CAST(dump_at AS DATE), 'order_items', 'money', id FROM order_item_dumps WHERE unit_price < 0
UNION ALL
SELECT CAST(dump_at AS DATE), 'payments', 'money', id FROM payment_dumps WHERE amount < 0
UNION ALL
SELECT CAST(dump_at AS DATE), 'order_items', 'quantity', id FROM order_item_dumps WHERE quantity <= 0
UNION ALL
SELECT CAST(dump_at AS DATE), 'orders', 'order_status', id FROM order_dumps WHERE status NOT IN ('new', 'paid', 'processing', 'shipped', 'delivered', 'cancelled')
UNION ALL
SELECT CAST(dump_at AS DATE), 'payments', 'payment_status', id FROM payment_dumps WHERE status NOT IN ('failed', 'successful', 'pending')
UNION ALL
SELECT CAST(dump_at AS DATE), 'payments', 'payment_method', id FROM payment_dumps WHERE payment_method NOT IN ('card', 'cash', 'bank_transfer')
)
