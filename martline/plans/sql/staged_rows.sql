-- Staging rows of a transaction slice `tx`: five left lookups, exact repeats dropped
-- with price as text, one category relabelled, price parsed, positive prices kept.
WITH joined AS (
  SELECT t.invoice_no, t.invoice_date, t.user_id, u.first_name || ' ' || u.last_name AS full_name,
         t.gender_id, g.gender_name, t.category_id, c.label AS category, t.quantity, t.price,
         t.payment_method_id, pm.label AS payment_method, t.shopping_mall_id, m.label AS shopping_mall
  FROM tx t
  LEFT JOIN page_records u ON t.user_id = u.id
  LEFT JOIN (SELECT id, label FROM masters WHERE sheet = 'master_category') c ON t.category_id = c.id
  LEFT JOIN (SELECT id, label FROM masters WHERE sheet = 'master_payment_method') pm ON t.payment_method_id = pm.id
  LEFT JOIN (SELECT id, label FROM masters WHERE sheet = 'master_shopping_mall') m ON t.shopping_mall_id = m.id
  LEFT JOIN gender_records g ON t.gender_id = g.id
), parsed AS (
  SELECT invoice_no, invoice_date, user_id, full_name, gender_id, gender_name, category_id,
         CASE WHEN category = 'Food & Beverage' THEN 'Food and Beverage' ELSE category END AS category,
         quantity, CAST(trim(price) AS DOUBLE) AS price, payment_method_id, payment_method,
         shopping_mall_id, shopping_mall
  FROM (SELECT DISTINCT * FROM joined)
)
SELECT * FROM parsed WHERE price > 0 AND NOT isnan(price)
