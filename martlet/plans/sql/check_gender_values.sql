SELECT employee_id, gender FROM dim_employee WHERE gender IS NOT NULL AND gender NOT IN ('F', 'M')
