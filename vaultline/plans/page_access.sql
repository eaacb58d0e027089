-- Every logged role against every application page; missing grants deny.
WITH roles AS (SELECT DISTINCT user_role, regexp_replace(user_role, '^"+|"+$', '', 'g') AS role_name FROM agent_replies),
pages(page_key) AS (VALUES ('chat'), ('document_upload'), ('customer_360'), ('cost_dashboard'), ('eval_dashboard'))
SELECT r.user_role, r.role_name, p.page_key, coalesce(g.allowed, false) AS allowed
FROM roles r CROSS JOIN pages p
LEFT JOIN role_pages g ON g.role_name = r.role_name AND g.page_key = p.page_key
