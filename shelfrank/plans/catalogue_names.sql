-- One name per catalogue id: the smallest non-null name.
SELECT item_id, min(name) AS name, count(*) AS editions FROM books GROUP BY item_id
