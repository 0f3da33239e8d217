SELECT *, date_trunc('month', report_month)::DATE AS period FROM reported_figures WHERE reported_value IS NOT NULL
