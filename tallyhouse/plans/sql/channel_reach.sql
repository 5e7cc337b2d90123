SELECT count(*) AS orders, count(DISTINCT cliente_id) AS customers FROM fact_pedido WHERE canal_venta = 'Web'
