SELECT * FROM $lander_test_landings WHERE landing_page IN ('/home', '/lander-1')
