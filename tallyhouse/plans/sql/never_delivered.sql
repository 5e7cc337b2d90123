SELECT cliente_id, razon_social, canal, fecha_alta FROM dim_cliente ANTI JOIN deliveries USING (cliente_id)
