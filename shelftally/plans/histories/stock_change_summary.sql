SELECT product_id, coalesce(p.name, 'Product ' || product_id) AS name, count(*) AS change_count,
       count(*) FILTER (stock_increased > 0) AS import_count, count(*) FILTER (stock_decreased > 0) AS export_count,
       min(h.date) AS first_change, max(h.date) AS last_change
FROM stock_history h LEFT JOIN products p USING (product_id)
WHERE h.date::DATE BETWEEN DATE '2025-09-05' AND DATE '2026-01-15' AND (stock_increased > 0 OR stock_decreased > 0)
GROUP BY ALL
ORDER BY change_count DESC, name, product_id
