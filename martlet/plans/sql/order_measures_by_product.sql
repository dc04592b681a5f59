SELECT p.product_id, p.product_name, t.subtotal, t.tax_amount, t.freight, t.total_sales, t.order_count
FROM dim_product p, (SELECT CAST(sum(subtotal) AS DECIMAL(38,4)) AS subtotal, CAST(sum(tax_amount) AS DECIMAL(38,4)) AS tax_amount,
       CAST(sum(freight) AS DECIMAL(38,4)) AS freight, count(*) AS order_count, CAST(sum(subtotal) + coalesce(sum(tax_amount), 0) + coalesce(sum(freight), 0) AS DECIMAL(38,4)) AS total_sales FROM order_totals) t
