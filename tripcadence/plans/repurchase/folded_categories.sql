-- Gender, tier and destination with all but their ten commonest levels folded into OTHER.
WITH levels AS (
    SELECT row_seq, coalesce(genero, 'nan') AS gender, coalesce(nome_categoria, 'nan') AS tier,
           coalesce(cidade_ida_destino, 'nan') AS city
    FROM travel_export
), genders AS (SELECT gender FROM levels GROUP BY gender ORDER BY count(*) DESC, gender LIMIT 10),
   tiers AS (SELECT tier FROM levels GROUP BY tier ORDER BY count(*) DESC, tier LIMIT 10),
   cities AS (SELECT city FROM levels GROUP BY city ORDER BY count(*) DESC, city LIMIT 10)
SELECT row_seq, if(gender IN (FROM genders), gender, 'OTHER') AS genero_cap,
       if(tier IN (FROM tiers), tier, 'OTHER') AS nome_categoria_cap,
       if(city IN (FROM cities), city, 'OTHER') AS destino_cap
FROM levels
