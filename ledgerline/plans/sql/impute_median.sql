-- Customer ages and salary estimates with NULLs filled by the interpolated median.
SELECT customer_id,
       coalesce(CAST(age AS DOUBLE), (SELECT quantile_cont(age, 0.5) FROM bank_customers)) AS age,
       coalesce(salary_estimate, (SELECT quantile_cont(salary_estimate, 0.5) FROM bank_customers)) AS salary_estimate
FROM bank_customers
