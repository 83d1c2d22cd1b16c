SELECT condition_name, count(*) AS count, min(id) AS lowest_id FROM conditions GROUP BY ALL HAVING count(*) >= 2
