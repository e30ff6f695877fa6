SELECT user_id AS ID_USUARIO, post_text AS TWEET, created_date AS DATA_CRIACAO, screen_name AS USUARIO,
  user_description AS DESCRICAO_DO_USUARIO, user_location AS LOCALIZACAO_DO_USUARIO,
  following_count AS SEGUINDO, follower_count AS SEGUIDORES, user_post_count AS NUMERO_TOTAL_DE_TWEETS,
  year(created_date)::INT AS ANO_DO_TWEET, month(created_date)::INT AS MES_DO_TWEET,
  day(created_date)::INT AS DIA_DO_TWEET, nullif(hashtag, '') AS HASHTAG_PESQUISADA
FROM landing_posts
