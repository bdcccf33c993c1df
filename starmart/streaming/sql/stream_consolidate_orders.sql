-- uses: consolidate_orders
SELECT * FROM consolidate_orders
