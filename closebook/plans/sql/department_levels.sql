-- Every department in use, paired with itself and with each department above it.
WITH RECURSIVE reached(department, level) AS (
    SELECT department, department
    FROM (SELECT department FROM expense_lines UNION SELECT department FROM hr_employees)
    UNION
    SELECT department, parent_name
    FROM reached
    JOIN dimension_maps ON map_name = 'department' AND child_name = level AND parent_name IS NOT NULL
)
SELECT * FROM reached
