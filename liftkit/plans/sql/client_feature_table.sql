-- All 99 client features in feature-table order.
-- Reference for the Spark job of the same name, over views named after the input tables.
WITH lines AS (
  SELECT *, coalesce(transaction_datetime >= TIMESTAMP '2019-02-18 00:00:00', false) AS recent
  FROM purchases
),
txn AS (
  SELECT client_id, transaction_id,
         count(*) AS lines,
         count(*) FILTER (WHERE recent) AS recent_lines,
         avg(purchase_sum) AS purch_sum,
         avg(CASE WHEN recent THEN purchase_sum END) AS last_purch_sum,
         coalesce(sum(product_quantity), 0) AS product_quant,
         coalesce(sum(CASE WHEN recent THEN product_quantity END), 0) AS last_product_quant,
         avg(regular_points_received) AS reg_rec,
         avg(CASE WHEN recent THEN regular_points_received END) AS last_reg_rec,
         avg(express_points_received) AS exp_rec,
         avg(CASE WHEN recent THEN express_points_received END) AS last_exp_rec,
         avg(regular_points_spent) AS reg_spent,
         avg(CASE WHEN recent THEN regular_points_spent END) AS last_reg_spent,
         avg(express_points_spent) AS exp_spent,
         avg(CASE WHEN recent THEN express_points_spent END) AS last_exp_spent,
         count(DISTINCT product_id) AS uniq_prod_by_trunc,
         count(DISTINCT CASE WHEN recent THEN product_id END) AS last_uniq_prod_by_trunc,
         avg(trn_sum_from_iss) AS trn_sum_from_iss,
         avg(CASE WHEN recent THEN trn_sum_from_iss END) AS last_trn_sum_from_iss,
         avg(trn_sum_from_red) AS trn_sum_from_red,
         avg(CASE WHEN recent THEN trn_sum_from_red END) AS last_trn_sum_from_red
  FROM lines
  GROUP BY client_id, transaction_id
),
tstats AS (
  SELECT client_id,
         count(*) AS groups,
         count(*) FILTER (WHERE recent_lines > 0) AS last_groups,
         avg(purch_sum) AS purch_sum__mean,
         max(purch_sum) AS purch_sum__max,
         min(purch_sum) AS purch_sum__min,
         stddev_samp(purch_sum) AS purch_sum__std,
         avg(CASE WHEN recent_lines > 0 THEN last_purch_sum END) AS last_purch_sum__mean,
         max(CASE WHEN recent_lines > 0 THEN last_purch_sum END) AS last_purch_sum__max,
         min(CASE WHEN recent_lines > 0 THEN last_purch_sum END) AS last_purch_sum__min,
         stddev_samp(CASE WHEN recent_lines > 0 THEN last_purch_sum END) AS last_purch_sum__std,
         avg(product_quant) AS product_quant__mean,
         max(product_quant) AS product_quant__max,
         min(product_quant) AS product_quant__min,
         stddev_samp(product_quant) AS product_quant__std,
         avg(CASE WHEN recent_lines > 0 THEN last_product_quant END) AS last_product_quant__mean,
         max(CASE WHEN recent_lines > 0 THEN last_product_quant END) AS last_product_quant__max,
         min(CASE WHEN recent_lines > 0 THEN last_product_quant END) AS last_product_quant__min,
         stddev_samp(CASE WHEN recent_lines > 0 THEN last_product_quant END) AS last_product_quant__std,
         avg(reg_rec) AS reg_rec__mean,
         max(reg_rec) AS reg_rec__max,
         min(reg_rec) AS reg_rec__min,
         stddev_samp(reg_rec) AS reg_rec__std,
         avg(CASE WHEN recent_lines > 0 THEN last_reg_rec END) AS last_reg_rec__mean,
         max(CASE WHEN recent_lines > 0 THEN last_reg_rec END) AS last_reg_rec__max,
         min(CASE WHEN recent_lines > 0 THEN last_reg_rec END) AS last_reg_rec__min,
         stddev_samp(CASE WHEN recent_lines > 0 THEN last_reg_rec END) AS last_reg_rec__std,
         avg(exp_rec) AS exp_rec__mean,
         max(exp_rec) AS exp_rec__max,
         min(exp_rec) AS exp_rec__min,
         stddev_samp(exp_rec) AS exp_rec__std,
         avg(CASE WHEN recent_lines > 0 THEN last_exp_rec END) AS last_exp_rec__mean,
         max(CASE WHEN recent_lines > 0 THEN last_exp_rec END) AS last_exp_rec__max,
         min(CASE WHEN recent_lines > 0 THEN last_exp_rec END) AS last_exp_rec__min,
         stddev_samp(CASE WHEN recent_lines > 0 THEN last_exp_rec END) AS last_exp_rec__std,
         avg(reg_spent) AS reg_spent__mean,
         max(reg_spent) AS reg_spent__max,
         min(reg_spent) AS reg_spent__min,
         stddev_samp(reg_spent) AS reg_spent__std,
         avg(CASE WHEN recent_lines > 0 THEN last_reg_spent END) AS last_reg_spent__mean,
         max(CASE WHEN recent_lines > 0 THEN last_reg_spent END) AS last_reg_spent__max,
         min(CASE WHEN recent_lines > 0 THEN last_reg_spent END) AS last_reg_spent__min,
         stddev_samp(CASE WHEN recent_lines > 0 THEN last_reg_spent END) AS last_reg_spent__std,
         avg(exp_spent) AS exp_spent__mean,
         max(exp_spent) AS exp_spent__max,
         min(exp_spent) AS exp_spent__min,
         stddev_samp(exp_spent) AS exp_spent__std,
         avg(CASE WHEN recent_lines > 0 THEN last_exp_spent END) AS last_exp_spent__mean,
         max(CASE WHEN recent_lines > 0 THEN last_exp_spent END) AS last_exp_spent__max,
         min(CASE WHEN recent_lines > 0 THEN last_exp_spent END) AS last_exp_spent__min,
         stddev_samp(CASE WHEN recent_lines > 0 THEN last_exp_spent END) AS last_exp_spent__std,
         avg(uniq_prod_by_trunc) AS uniq_prod_by_trunc__mean,
         max(uniq_prod_by_trunc) AS uniq_prod_by_trunc__max,
         min(uniq_prod_by_trunc) AS uniq_prod_by_trunc__min,
         stddev_samp(uniq_prod_by_trunc) AS uniq_prod_by_trunc__std,
         avg(CASE WHEN recent_lines > 0 THEN last_uniq_prod_by_trunc END) AS last_uniq_prod_by_trunc__mean,
         max(CASE WHEN recent_lines > 0 THEN last_uniq_prod_by_trunc END) AS last_uniq_prod_by_trunc__max,
         min(CASE WHEN recent_lines > 0 THEN last_uniq_prod_by_trunc END) AS last_uniq_prod_by_trunc__min,
         stddev_samp(CASE WHEN recent_lines > 0 THEN last_uniq_prod_by_trunc END) AS last_uniq_prod_by_trunc__std,
         avg(trn_sum_from_iss) AS trn_sum_from_iss__mean,
         max(trn_sum_from_iss) AS trn_sum_from_iss__max,
         min(trn_sum_from_iss) AS trn_sum_from_iss__min,
         stddev_samp(trn_sum_from_iss) AS trn_sum_from_iss__std,
         avg(CASE WHEN recent_lines > 0 THEN last_trn_sum_from_iss END) AS last_trn_sum_from_iss__mean,
         max(CASE WHEN recent_lines > 0 THEN last_trn_sum_from_iss END) AS last_trn_sum_from_iss__max,
         min(CASE WHEN recent_lines > 0 THEN last_trn_sum_from_iss END) AS last_trn_sum_from_iss__min,
         stddev_samp(CASE WHEN recent_lines > 0 THEN last_trn_sum_from_iss END) AS last_trn_sum_from_iss__std,
         avg(trn_sum_from_red) AS trn_sum_from_red__mean,
         max(trn_sum_from_red) AS trn_sum_from_red__max,
         min(trn_sum_from_red) AS trn_sum_from_red__min,
         stddev_samp(trn_sum_from_red) AS trn_sum_from_red__std,
         avg(CASE WHEN recent_lines > 0 THEN last_trn_sum_from_red END) AS last_trn_sum_from_red__mean,
         max(CASE WHEN recent_lines > 0 THEN last_trn_sum_from_red END) AS last_trn_sum_from_red__max,
         min(CASE WHEN recent_lines > 0 THEN last_trn_sum_from_red END) AS last_trn_sum_from_red__min,
         stddev_samp(CASE WHEN recent_lines > 0 THEN last_trn_sum_from_red END) AS last_trn_sum_from_red__std
  FROM txn
  WHERE transaction_id IS NOT NULL
  GROUP BY client_id
),
counts AS (
  SELECT client_id,
         count(*) AS count_all_purschases,
         count(*) FILTER (WHERE recent) AS last_count_all_purschases,
         count(DISTINCT store_id) AS stores,
         count(DISTINCT CASE WHEN recent THEN store_id END) AS last_stores
  FROM lines
  GROUP BY client_id
),
shop AS (
  SELECT client_id, store_id,
         count(DISTINCT product_id) AS product_uni,
         count(DISTINCT CASE WHEN recent THEN product_id END) AS last_product_uni,
         count(*) FILTER (WHERE recent) AS recent_lines
  FROM lines
  WHERE store_id IS NOT NULL
  GROUP BY client_id, store_id
),
sstats AS (
  SELECT client_id,
         count(*) AS shops,
         count(*) FILTER (WHERE recent_lines > 0) AS last_shops,
         avg(product_uni) AS product_uni__mean,
         max(product_uni) AS product_uni__max,
         min(product_uni) AS product_uni__min,
         stddev_samp(product_uni) AS product_uni__std,
         avg(CASE WHEN recent_lines > 0 THEN last_product_uni END) AS last_product_uni__mean,
         max(CASE WHEN recent_lines > 0 THEN last_product_uni END) AS last_product_uni__max,
         min(CASE WHEN recent_lines > 0 THEN last_product_uni END) AS last_product_uni__min,
         stddev_samp(CASE WHEN recent_lines > 0 THEN last_product_uni END) AS last_product_uni__std
  FROM shop
  GROUP BY client_id
),
fav AS (
  SELECT client_id, max(n) AS lovely_prod_count, max(CASE WHEN rn > 0 THEN rn END) AS last_lovely_prod_count
  FROM (SELECT client_id, product_id, count(*) AS n, count(*) FILTER (WHERE recent) AS rn
        FROM lines WHERE product_id IS NOT NULL GROUP BY client_id, product_id) AS cp
  GROUP BY client_id
)
SELECT c.client_id,
       CAST(CASE WHEN c.gender = 'M' THEN 1 ELSE 0 END AS INTEGER) AS gender_M,
       CAST(CASE WHEN c.gender = 'F' THEN 1 ELSE 0 END AS INTEGER) AS gender_F,
       CAST(CASE WHEN c.gender = 'U' THEN 1 ELSE 0 END AS INTEGER) AS gender_U,
       CAST(coalesce(c.age, 0) AS BIGINT) AS age,
       coalesce(epoch(c.first_issue_date), 0) AS first_issue_time,
       coalesce(epoch(c.first_redeem_date), 0) AS first_redeem_time,
       coalesce(epoch(c.first_redeem_date) - epoch(c.first_issue_date), 0) AS issue_redeem_delay,
       CASE WHEN counts.count_all_purschases > 0 THEN counts.count_all_purschases END AS count_all_purschases,
       CASE WHEN counts.count_all_purschases > 0 THEN counts.stores END AS count_all_stores,
       CASE WHEN groups > 0 THEN CAST(trunc(CASE WHEN round(purch_sum__mean, 6) > 0 THEN ln(round(purch_sum__mean, 6)) ELSE 0 END) AS BIGINT) END AS purch_sum,
       CASE WHEN groups > 0 THEN CAST(trunc(CASE WHEN round(purch_sum__max, 6) > 0 THEN ln(round(purch_sum__max, 6)) ELSE 0 END) AS BIGINT) END AS purch_sum_max,
       CASE WHEN groups > 0 THEN CAST(trunc(CASE WHEN round(purch_sum__min, 6) > 0 THEN ln(round(purch_sum__min, 6)) ELSE 0 END) AS BIGINT) END AS purch_sum_min,
       CASE WHEN groups > 0 THEN CAST(trunc(CASE WHEN round(purch_sum__std, 6) > 0 THEN ln(round(purch_sum__std, 6)) ELSE 0 END) AS BIGINT) END AS purch_sum_std,
       CASE WHEN shops > 0 THEN CAST(trunc(CASE WHEN round(product_uni__mean, 6) > 0 THEN ln(round(product_uni__mean, 6)) ELSE 0 END) AS BIGINT) END AS product_uni,
       CASE WHEN shops > 0 THEN CAST(trunc(CASE WHEN round(product_uni__max, 6) > 0 THEN ln(round(product_uni__max, 6)) ELSE 0 END) AS BIGINT) END AS product_uni_max,
       CASE WHEN shops > 0 THEN CAST(trunc(CASE WHEN round(product_uni__min, 6) > 0 THEN ln(round(product_uni__min, 6)) ELSE 0 END) AS BIGINT) END AS product_uni_min,
       CASE WHEN shops > 0 THEN CAST(trunc(CASE WHEN round(product_uni__std, 6) > 0 THEN ln(round(product_uni__std, 6)) ELSE 0 END) AS BIGINT) END AS product_uni_std,
       CASE WHEN groups > 0 THEN CAST(trunc(CASE WHEN round(product_quant__mean, 6) > 0 THEN ln(round(product_quant__mean, 6)) ELSE 0 END) AS BIGINT) END AS product_quant,
       CASE WHEN groups > 0 THEN CAST(trunc(CASE WHEN round(product_quant__max, 6) > 0 THEN ln(round(product_quant__max, 6)) ELSE 0 END) AS BIGINT) END AS product_quant_max,
       CASE WHEN groups > 0 THEN CAST(trunc(CASE WHEN round(product_quant__min, 6) > 0 THEN ln(round(product_quant__min, 6)) ELSE 0 END) AS BIGINT) END AS product_quant_min,
       CASE WHEN groups > 0 THEN CAST(trunc(CASE WHEN round(product_quant__std, 6) > 0 THEN ln(round(product_quant__std, 6)) ELSE 0 END) AS BIGINT) END AS product_quant_std,
       CASE WHEN groups > 0 THEN CAST(trunc(coalesce(round(reg_rec__mean, 6), 0)) AS BIGINT) END AS reg_rec,
       CASE WHEN groups > 0 THEN CAST(trunc(coalesce(round(reg_rec__max, 6), 0)) AS BIGINT) END AS reg_rec_max,
       CASE WHEN groups > 0 THEN CAST(trunc(coalesce(round(reg_rec__min, 6), 0)) AS BIGINT) END AS reg_rec_min,
       CASE WHEN groups > 0 THEN CAST(trunc(coalesce(round(reg_rec__std, 6), 0)) AS BIGINT) END AS reg_rec_std,
       CASE WHEN groups > 0 THEN CAST(trunc(coalesce(round(exp_rec__mean, 6), 0)) AS BIGINT) END AS exp_rec,
       CASE WHEN groups > 0 THEN CAST(trunc(coalesce(round(exp_rec__max, 6), 0)) AS BIGINT) END AS exp_rec_max,
       CASE WHEN groups > 0 THEN CAST(trunc(coalesce(round(exp_rec__min, 6), 0)) AS BIGINT) END AS exp_rec_min,
       CASE WHEN groups > 0 THEN CAST(trunc(coalesce(round(exp_rec__std, 6), 0)) AS BIGINT) END AS exp_rec_std,
       CASE WHEN groups > 0 THEN CAST(trunc(coalesce(round(reg_spent__mean, 6), 0)) AS BIGINT) END AS reg_spent,
       CASE WHEN groups > 0 THEN CAST(trunc(coalesce(round(reg_spent__max, 6), 0)) AS BIGINT) END AS reg_spent_max,
       CASE WHEN groups > 0 THEN CAST(trunc(coalesce(round(reg_spent__min, 6), 0)) AS BIGINT) END AS reg_spent_min,
       CASE WHEN groups > 0 THEN CAST(trunc(coalesce(round(reg_spent__std, 6), 0)) AS BIGINT) END AS reg_spent_std,
       CASE WHEN groups > 0 THEN CAST(trunc(coalesce(round(exp_spent__mean, 6), 0)) AS BIGINT) END AS exp_spent,
       CASE WHEN groups > 0 THEN CAST(trunc(coalesce(round(exp_spent__max, 6), 0)) AS BIGINT) END AS exp_spent_max,
       CASE WHEN groups > 0 THEN CAST(trunc(coalesce(round(exp_spent__min, 6), 0)) AS BIGINT) END AS exp_spent_min,
       CASE WHEN groups > 0 THEN CAST(trunc(coalesce(round(exp_spent__std, 6), 0)) AS BIGINT) END AS exp_spent_std,
       CASE WHEN groups > 0 THEN CAST(trunc(CASE WHEN round(uniq_prod_by_trunc__mean, 6) > 0 THEN ln(round(uniq_prod_by_trunc__mean, 6)) ELSE 0 END) AS BIGINT) END AS uniq_prod_by_trunc,
       CASE WHEN groups > 0 THEN CAST(trunc(CASE WHEN round(uniq_prod_by_trunc__max, 6) > 0 THEN ln(round(uniq_prod_by_trunc__max, 6)) ELSE 0 END) AS BIGINT) END AS uniq_prod_by_trunc_max,
       CASE WHEN groups > 0 THEN CAST(trunc(CASE WHEN round(uniq_prod_by_trunc__min, 6) > 0 THEN ln(round(uniq_prod_by_trunc__min, 6)) ELSE 0 END) AS BIGINT) END AS uniq_prod_by_trunc_min,
       CASE WHEN groups > 0 THEN CAST(trunc(CASE WHEN round(uniq_prod_by_trunc__std, 6) > 0 THEN ln(round(uniq_prod_by_trunc__std, 6)) ELSE 0 END) AS BIGINT) END AS uniq_prod_by_trunc_std,
       CASE WHEN groups > 0 THEN CAST(trunc(CASE WHEN round(trn_sum_from_iss__mean, 6) > 0 THEN ln(round(trn_sum_from_iss__mean, 6)) ELSE 0 END) AS BIGINT) END AS trn_sum_from_iss,
       CASE WHEN groups > 0 THEN CAST(trunc(CASE WHEN round(trn_sum_from_iss__max, 6) > 0 THEN ln(round(trn_sum_from_iss__max, 6)) ELSE 0 END) AS BIGINT) END AS trn_sum_from_iss_max,
       CASE WHEN groups > 0 THEN CAST(trunc(CASE WHEN round(trn_sum_from_iss__min, 6) > 0 THEN ln(round(trn_sum_from_iss__min, 6)) ELSE 0 END) AS BIGINT) END AS trn_sum_from_iss_min,
       CASE WHEN groups > 0 THEN CAST(trunc(CASE WHEN round(trn_sum_from_iss__std, 6) > 0 THEN ln(round(trn_sum_from_iss__std, 6)) ELSE 0 END) AS BIGINT) END AS trn_sum_from_iss_std,
       CASE WHEN groups > 0 THEN CAST(trunc(CASE WHEN round(trn_sum_from_red__mean, 6) > 0 THEN ln(round(trn_sum_from_red__mean, 6)) ELSE 0 END) AS BIGINT) END AS trn_sum_from_red,
       CASE WHEN groups > 0 THEN CAST(trunc(CASE WHEN round(trn_sum_from_red__max, 6) > 0 THEN ln(round(trn_sum_from_red__max, 6)) ELSE 0 END) AS BIGINT) END AS trn_sum_from_red_max,
       CASE WHEN groups > 0 THEN CAST(trunc(CASE WHEN round(trn_sum_from_red__min, 6) > 0 THEN ln(round(trn_sum_from_red__min, 6)) ELSE 0 END) AS BIGINT) END AS trn_sum_from_red_min,
       CASE WHEN groups > 0 THEN CAST(trunc(CASE WHEN round(trn_sum_from_red__std, 6) > 0 THEN ln(round(trn_sum_from_red__std, 6)) ELSE 0 END) AS BIGINT) END AS trn_sum_from_red_std,
       CASE WHEN counts.last_count_all_purschases > 0 THEN counts.last_count_all_purschases END AS last_count_all_purschases,
       CASE WHEN counts.last_count_all_purschases > 0 THEN counts.last_stores END AS last_count_all_stores,
       CASE WHEN last_groups > 0 THEN CAST(trunc(CASE WHEN round(last_purch_sum__mean, 6) > 0 THEN ln(round(last_purch_sum__mean, 6)) ELSE 0 END) AS BIGINT) END AS last_purch_sum,
       CASE WHEN last_groups > 0 THEN CAST(trunc(CASE WHEN round(last_purch_sum__max, 6) > 0 THEN ln(round(last_purch_sum__max, 6)) ELSE 0 END) AS BIGINT) END AS last_purch_sum_max,
       CASE WHEN last_groups > 0 THEN CAST(trunc(CASE WHEN round(last_purch_sum__min, 6) > 0 THEN ln(round(last_purch_sum__min, 6)) ELSE 0 END) AS BIGINT) END AS last_purch_sum_min,
       CASE WHEN last_groups > 0 THEN CAST(trunc(CASE WHEN round(last_purch_sum__std, 6) > 0 THEN ln(round(last_purch_sum__std, 6)) ELSE 0 END) AS BIGINT) END AS last_purch_sum_std,
       CASE WHEN last_shops > 0 THEN CAST(trunc(CASE WHEN round(last_product_uni__mean, 6) > 0 THEN ln(round(last_product_uni__mean, 6)) ELSE 0 END) AS BIGINT) END AS last_product_uni,
       CASE WHEN last_shops > 0 THEN CAST(trunc(CASE WHEN round(last_product_uni__max, 6) > 0 THEN ln(round(last_product_uni__max, 6)) ELSE 0 END) AS BIGINT) END AS last_product_uni_max,
       CASE WHEN last_shops > 0 THEN CAST(trunc(CASE WHEN round(last_product_uni__min, 6) > 0 THEN ln(round(last_product_uni__min, 6)) ELSE 0 END) AS BIGINT) END AS last_product_uni_min,
       CASE WHEN last_shops > 0 THEN CAST(trunc(CASE WHEN round(last_product_uni__std, 6) > 0 THEN ln(round(last_product_uni__std, 6)) ELSE 0 END) AS BIGINT) END AS last_product_uni_std,
       CASE WHEN last_groups > 0 THEN CAST(trunc(CASE WHEN round(last_product_quant__mean, 6) > 0 THEN ln(round(last_product_quant__mean, 6)) ELSE 0 END) AS BIGINT) END AS last_product_quant,
       CASE WHEN last_groups > 0 THEN CAST(trunc(CASE WHEN round(last_product_quant__max, 6) > 0 THEN ln(round(last_product_quant__max, 6)) ELSE 0 END) AS BIGINT) END AS last_product_quant_max,
       CASE WHEN last_groups > 0 THEN CAST(trunc(CASE WHEN round(last_product_quant__min, 6) > 0 THEN ln(round(last_product_quant__min, 6)) ELSE 0 END) AS BIGINT) END AS last_product_quant_min,
       CASE WHEN last_groups > 0 THEN CAST(trunc(CASE WHEN round(last_product_quant__std, 6) > 0 THEN ln(round(last_product_quant__std, 6)) ELSE 0 END) AS BIGINT) END AS last_product_quant_std,
       CASE WHEN last_groups > 0 THEN CAST(trunc(coalesce(round(last_reg_rec__mean, 6), 0)) AS BIGINT) END AS last_reg_rec,
       CASE WHEN last_groups > 0 THEN CAST(trunc(coalesce(round(last_reg_rec__max, 6), 0)) AS BIGINT) END AS last_reg_rec_max,
       CASE WHEN last_groups > 0 THEN CAST(trunc(coalesce(round(last_reg_rec__min, 6), 0)) AS BIGINT) END AS last_reg_rec_min,
       CASE WHEN last_groups > 0 THEN CAST(trunc(coalesce(round(last_reg_rec__std, 6), 0)) AS BIGINT) END AS last_reg_rec_std,
       CASE WHEN last_groups > 0 THEN CAST(trunc(coalesce(round(last_exp_rec__mean, 6), 0)) AS BIGINT) END AS last_exp_rec,
       CASE WHEN last_groups > 0 THEN CAST(trunc(coalesce(round(last_exp_rec__max, 6), 0)) AS BIGINT) END AS last_exp_rec_max,
       CASE WHEN last_groups > 0 THEN CAST(trunc(coalesce(round(last_exp_rec__min, 6), 0)) AS BIGINT) END AS last_exp_rec_min,
       CASE WHEN last_groups > 0 THEN CAST(trunc(coalesce(round(last_exp_rec__std, 6), 0)) AS BIGINT) END AS last_exp_rec_std,
       CASE WHEN last_groups > 0 THEN CAST(trunc(coalesce(round(last_reg_spent__mean, 6), 0)) AS BIGINT) END AS last_reg_spent,
       CASE WHEN last_groups > 0 THEN CAST(trunc(coalesce(round(last_reg_spent__max, 6), 0)) AS BIGINT) END AS last_reg_spent_max,
       CASE WHEN last_groups > 0 THEN CAST(trunc(coalesce(round(last_reg_spent__min, 6), 0)) AS BIGINT) END AS last_reg_spent_min,
       CASE WHEN last_groups > 0 THEN CAST(trunc(coalesce(round(last_reg_spent__std, 6), 0)) AS BIGINT) END AS last_reg_spent_std,
       CASE WHEN last_groups > 0 THEN CAST(trunc(coalesce(round(last_exp_spent__mean, 6), 0)) AS BIGINT) END AS last_exp_spent,
       CASE WHEN last_groups > 0 THEN CAST(trunc(coalesce(round(last_exp_spent__max, 6), 0)) AS BIGINT) END AS last_exp_spent_max,
       CASE WHEN last_groups > 0 THEN CAST(trunc(coalesce(round(last_exp_spent__min, 6), 0)) AS BIGINT) END AS last_exp_spent_min,
       CASE WHEN last_groups > 0 THEN CAST(trunc(coalesce(round(last_exp_spent__std, 6), 0)) AS BIGINT) END AS last_exp_spent_std,
       CASE WHEN last_groups > 0 THEN CAST(trunc(CASE WHEN round(last_uniq_prod_by_trunc__mean, 6) > 0 THEN ln(round(last_uniq_prod_by_trunc__mean, 6)) ELSE 0 END) AS BIGINT) END AS last_uniq_prod_by_trunc,
       CASE WHEN last_groups > 0 THEN CAST(trunc(CASE WHEN round(last_uniq_prod_by_trunc__max, 6) > 0 THEN ln(round(last_uniq_prod_by_trunc__max, 6)) ELSE 0 END) AS BIGINT) END AS last_uniq_prod_by_trunc_max,
       CASE WHEN last_groups > 0 THEN CAST(trunc(CASE WHEN round(last_uniq_prod_by_trunc__min, 6) > 0 THEN ln(round(last_uniq_prod_by_trunc__min, 6)) ELSE 0 END) AS BIGINT) END AS last_uniq_prod_by_trunc_min,
       CASE WHEN last_groups > 0 THEN CAST(trunc(CASE WHEN round(last_uniq_prod_by_trunc__std, 6) > 0 THEN ln(round(last_uniq_prod_by_trunc__std, 6)) ELSE 0 END) AS BIGINT) END AS last_uniq_prod_by_trunc_std,
       CASE WHEN last_groups > 0 THEN CAST(trunc(CASE WHEN round(last_trn_sum_from_iss__mean, 6) > 0 THEN ln(round(last_trn_sum_from_iss__mean, 6)) ELSE 0 END) AS BIGINT) END AS last_trn_sum_from_iss,
       CASE WHEN last_groups > 0 THEN CAST(trunc(CASE WHEN round(last_trn_sum_from_iss__max, 6) > 0 THEN ln(round(last_trn_sum_from_iss__max, 6)) ELSE 0 END) AS BIGINT) END AS last_trn_sum_from_iss_max,
       CASE WHEN last_groups > 0 THEN CAST(trunc(CASE WHEN round(last_trn_sum_from_iss__min, 6) > 0 THEN ln(round(last_trn_sum_from_iss__min, 6)) ELSE 0 END) AS BIGINT) END AS last_trn_sum_from_iss_min,
       CASE WHEN last_groups > 0 THEN CAST(trunc(CASE WHEN round(last_trn_sum_from_iss__std, 6) > 0 THEN ln(round(last_trn_sum_from_iss__std, 6)) ELSE 0 END) AS BIGINT) END AS last_trn_sum_from_iss_std,
       CASE WHEN last_groups > 0 THEN CAST(trunc(CASE WHEN round(last_trn_sum_from_red__mean, 6) > 0 THEN ln(round(last_trn_sum_from_red__mean, 6)) ELSE 0 END) AS BIGINT) END AS last_trn_sum_from_red,
       CASE WHEN last_groups > 0 THEN CAST(trunc(CASE WHEN round(last_trn_sum_from_red__max, 6) > 0 THEN ln(round(last_trn_sum_from_red__max, 6)) ELSE 0 END) AS BIGINT) END AS last_trn_sum_from_red_max,
       CASE WHEN last_groups > 0 THEN CAST(trunc(CASE WHEN round(last_trn_sum_from_red__min, 6) > 0 THEN ln(round(last_trn_sum_from_red__min, 6)) ELSE 0 END) AS BIGINT) END AS last_trn_sum_from_red_min,
       CASE WHEN last_groups > 0 THEN CAST(trunc(CASE WHEN round(last_trn_sum_from_red__std, 6) > 0 THEN ln(round(last_trn_sum_from_red__std, 6)) ELSE 0 END) AS BIGINT) END AS last_trn_sum_from_red_std,
       CAST(day(c.first_issue_date) AS INTEGER) AS first_issue_day,
       CAST(month(c.first_issue_date) AS INTEGER) AS first_issue_month,
       CAST(year(c.first_issue_date) AS INTEGER) AS first_issue_year,
       CAST(day(c.first_redeem_date) AS INTEGER) AS first_redeem_day,
       CAST(month(c.first_redeem_date) AS INTEGER) AS first_redeem_month,
       CAST(year(c.first_redeem_date) AS INTEGER) AS first_redeem_year,
       fav.lovely_prod_count,
       fav.last_lovely_prod_count
FROM loyalty_clients AS c
LEFT JOIN counts USING (client_id)
LEFT JOIN tstats USING (client_id)
LEFT JOIN sstats USING (client_id)
LEFT JOIN fav USING (client_id);
