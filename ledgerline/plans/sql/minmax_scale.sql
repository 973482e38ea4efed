-- Loan income, amount and debt-to-income ratio scaled into 0..1.
WITH s AS (SELECT min(income) AS i0, max(income) AS i1, min(loan_amount) AS l0, max(loan_amount) AS l1,
                  min(debt_to_income_ratio) AS d0, max(debt_to_income_ratio) AS d1 FROM loan_apps)
SELECT application_id,
       CASE WHEN income IS NULL THEN NULL WHEN i1 = i0 THEN 0.0 ELSE (income - i0) / (i1 - i0) END AS income,
       CASE WHEN loan_amount IS NULL THEN NULL WHEN l1 = l0 THEN 0.0 ELSE (loan_amount - l0) / (l1 - l0) END AS loan_amount,
       CASE WHEN debt_to_income_ratio IS NULL THEN NULL WHEN d1 = d0 THEN 0.0
            ELSE (debt_to_income_ratio - d0) / (d1 - d0) END AS debt_to_income_ratio
FROM loan_apps, s
