-- needs: featured
-- The featured table.
SELECT ticker, exchange, year, is_finance, cr, ros, ds, tat, size, ros_next, target FROM featured
