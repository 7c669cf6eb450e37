-- needs: featured
-- Labelled featured rows, finance firms included.
SELECT ticker, exchange, year, is_finance, cr, ros, ds, tat, size, ros_next, target FROM supervised
