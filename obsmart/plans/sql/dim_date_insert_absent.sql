-- uses: usable_rows
SELECT *, false AS is_new FROM dim_date
UNION
SELECT date_id, NULL, NULL, NULL, true FROM usable_rows ANTI JOIN dim_date USING (date_id)
