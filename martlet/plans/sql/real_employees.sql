SELECT employee_id, full_name FROM employee_members WHERE employee_id <> 0
