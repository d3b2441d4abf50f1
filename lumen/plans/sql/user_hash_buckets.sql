-- salted 50-bucket md5 split of every feed user with the group of their latest row
SELECT user_id,
       arg_max(exp_group, struct_pack(t := time, g := exp_group)) AS exp_group,
       (('0x' || md5(CAST(user_id AS VARCHAR) || '-exp_mess_1'))::UHUGEINT % 50)::INTEGER AS bucket
FROM feed_actions GROUP BY user_id
