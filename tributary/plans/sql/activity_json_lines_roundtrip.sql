SELECT * FROM activity_readings;
