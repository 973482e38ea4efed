-- Least-squares line of property value on loan amount for secured loans.
WITH f AS (SELECT regr_intercept(property_value, loan_amount) AS b0, regr_slope(property_value, loan_amount) AS b1,
                  regr_r2(property_value, loan_amount) AS r2
           FROM loan_apps WHERE property_value > 0 AND loan_amount IS NOT NULL)
SELECT 'intercept' AS term, b0 AS coefficient, r2 FROM f
UNION ALL SELECT 'loan_amount', b1, r2 FROM f
