-- The lines of delivered orders, whether or not their customer, seller or product exists.
SELECT * FROM line_cents JOIN deliveries USING (pedido_id)
