SELECT * FROM planned_days WHERE day <= DATE '2025-08-31'
