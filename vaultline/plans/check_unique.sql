-- customer_id values found on two or more rows of the raw feed.
SELECT customer_id, count(*)::BIGINT AS occurrences FROM bank_customers
WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
