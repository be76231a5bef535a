-- The purchase columns of all acceptable export files.
SELECT d.row_seq, file_name,
       d.cells[list_position(h.fields, 'EMAIL_CLIENTE')] AS email_cliente,
       d.cells[list_position(h.fields, 'DATA_COMPRA')] AS data_compra,
       d.cells[list_position(h.fields, 'HORA_COMPRA')] AS hora_compra,
       d.cells[list_position(h.fields, 'VALOR_TOTAL_PASSAGEM')] AS valor_total_passagem,
       d.cells[list_position(h.fields, 'QUANTIDADE_PASSAGENS')] AS quantidade_passagens,
       d.cells[list_position(h.fields, 'GENERO')] AS genero,
       d.cells[list_position(h.fields, 'NOME_CATEGORIA')] AS nome_categoria,
       d.cells[list_position(h.fields, 'CIDADE_IDA_ORIGEM')] AS cidade_ida_origem,
       d.cells[list_position(h.fields, 'CIDADE_IDA_DESTINO')] AS cidade_ida_destino
FROM split_lines h JOIN split_lines d USING (file_name)
WHERE h.is_header AND NOT d.is_header AND d.csv_line <> ''
  AND list_has_all(h.fields, ['EMAIL_CLIENTE', 'DATA_COMPRA', 'HORA_COMPRA', 'VALOR_TOTAL_PASSAGEM',
                              'QUANTIDADE_PASSAGENS', 'GENERO', 'NOME_CATEGORIA', 'CIDADE_IDA_ORIGEM',
                              'CIDADE_IDA_DESTINO'])
