SELECT DISTINCT * FROM network_posts;
