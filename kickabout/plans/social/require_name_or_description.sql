SELECT id, filename IS NOT NULL OR body IS NOT NULL AS accepted FROM media
