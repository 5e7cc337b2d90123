FROM orphan_counts
    UNPIVOT (row_count FOR control IN (orders_without_customer, lines_without_product, orders_without_lines))
