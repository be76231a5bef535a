SELECT * FROM fato_compra WHERE id_cliente IN (SELECT fk_contact FROM newest_delivery)
