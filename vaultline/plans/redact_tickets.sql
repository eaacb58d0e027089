-- Ticket text with e-mail, phone, 'my name is' and 'my address is' phrases redacted.
SELECT ticket_id, customer_id,
       regexp_replace(regexp_replace(regexp_replace(regexp_replace(message_text,
         '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}', '[EMAIL]', 'g'),
         '\+1 \([0-9]{3}\) [0-9]{3}-[0-9]{4}|\([0-9]{3}\) [0-9]{3} [0-9]{4}|[0-9]{3}-[0-9]{3}-[0-9]{4}', '[PHONE_NUMBER]', 'g'),
         '(?i)(my name is )\pL+ \pL+', '\1[NAME]', 'g'),
         '(?i)(my address is )[^.]*', '\1[ADDRESS]', 'g') AS redacted_text
FROM (SELECT DISTINCT ON (ticket_id) * FROM support_tickets)
