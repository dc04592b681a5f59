SELECT * FROM employee_members
