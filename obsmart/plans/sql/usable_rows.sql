-- The staged rows that can be loaded, each once.
-- uses: usable_deliveries
SELECT DISTINCT * FROM usable_deliveries
