SELECT * FROM dim_employee
