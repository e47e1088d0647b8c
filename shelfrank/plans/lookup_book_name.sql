-- The name of book '23'.
SELECT min(name) AS name FROM books WHERE item_id = '23' GROUP BY item_id
