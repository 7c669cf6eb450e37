-- Indicators with stock/flow class, files carrying them and firm-years with a non-blank value.
SELECT h.indicator,
       CASE WHEN regexp_matches(upper(h.indicator), 'DOANH THU|LỢI NHUẬN|KHẤU HAO|CHI PHÍ|THUẾ|LÃI|LỖ|DÒNG TIỀN|CỔ TỨC')
            THEN 'flow' ELSE 'stock' END AS kind,
       count(DISTINCT h.file_id) AS files,
       coalesce(any_value(fy.firm_years), 0) AS firm_years
FROM headers h
LEFT JOIN (SELECT indicator, count(*) AS firm_years FROM (
             SELECT DISTINCT indicator, ticker, exchange, year FROM value_cells WHERE value IS NOT NULL AND value <> '')
           GROUP BY indicator) fy ON fy.indicator = h.indicator
WHERE h.role = 'value'
GROUP BY h.indicator
