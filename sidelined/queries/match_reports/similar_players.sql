-- uses: playing_profiles
SELECT player_id, generate_subscripts(nearest, 1)::INT AS place,
       unnest(nearest).similar_id AS similar_id, unnest(nearest).distance AS distance
FROM (SELECT one.player_id,
             min({'distance': list_distance(one.features, other.features), 'similar_id': other.player_id}, 5)
                 AS nearest
      FROM playing_profiles AS one JOIN playing_profiles AS other ON one.player_id <> other.player_id
      GROUP BY one.player_id)
