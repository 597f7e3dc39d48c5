SELECT policy_nbr, sr_category, month, create_dt, close_dt, closed, num_sr_catg, max_sr_time
FROM longest_requests
