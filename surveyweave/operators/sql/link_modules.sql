-- with: links catalogue citations manifest files modules
-- after: link
linkin AS (SELECT * FROM rm WHERE format = 'stata')
-- select
SELECT * FROM linked
