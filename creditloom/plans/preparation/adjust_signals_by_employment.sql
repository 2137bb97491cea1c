SELECT borrower_id,
       employment_type,
       utility_on_time_pct - if(employment_type = 'Unemployed', 15, 0) AS utility_on_time_pct,
       avg_bank_balance * if(employment_type = 'Salaried', 1.5e0, 1) AS avg_bank_balance,
       income_fluctuation_pct * if(employment_type = 'Salaried', 0.2e0, 1) AS income_fluctuation_pct
FROM borrower_signals
