SELECT CAST(row_number() OVER (ORDER BY invoice_id NULLS FIRST, employee_key NULLS FIRST,
                                        age_band_key NULLS FIRST, customer_key NULLS FIRST,
                                        product_key NULLS FIRST, date_key NULLS FIRST,
                                        region NULLS FIRST, source_system NULLS FIRST,
                                        customer_age NULLS FIRST, employee_age NULLS FIRST,
                                        employee_tenure NULLS FIRST, litres NULLS FIRST,
                                        unit_price NULLS FIRST, quantity NULLS FIRST,
                                        gross NULLS FIRST, discount_rate NULLS FIRST,
                                        net NULLS FIRST) AS BIGINT) AS sale_key, *
FROM {{fact_sales_rows}}
