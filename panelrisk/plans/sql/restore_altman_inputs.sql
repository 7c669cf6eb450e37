-- needs: bundle
-- Test inputs with the log undone.
SELECT ticker, year, cr, ros, ds, tat FROM restored
