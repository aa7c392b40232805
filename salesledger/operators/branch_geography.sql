SELECT b.branch_id, b.branch, b.state_id, s.state, s.country_id, c.country
FROM branches b
JOIN states s ON b.state_id = s.state_id
JOIN countries c ON s.country_id = c.country_id
