-- channel dimension from the channel seed
SELECT upper(trim(target_code)) AS channel_code, min(attribute) AS channel_class,
       coalesce(min(attribute) = 'online', false) AS is_online
FROM code_maps WHERE trim(map_name) = 'channel' AND target_code IS NOT NULL GROUP BY 1
