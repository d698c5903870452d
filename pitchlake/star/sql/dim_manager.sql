-- The latest mention of each manager.
-- uses: listed_managers
SELECT manager.id AS manager_id, manager.name AS manager_name, manager.nickname AS manager_nickname,
       manager.dob AS manager_dob, manager.country.name AS manager_country
FROM listed_managers
QUALIFY row_number() OVER (
    PARTITION BY manager_id
    ORDER BY landed_at DESC, manager_name DESC, manager_nickname DESC, manager_dob DESC,
             manager_country DESC) = 1
