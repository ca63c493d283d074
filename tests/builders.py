"""Small message tables built by the tests themselves.

The notification records below are made up for the tests: invented request
ids, fees and provinces dated 2017-04-12, as a log would carry them.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

GOLDEN_LINES = [
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"1000","requestId":"20170412030017876001","receiveNotifyTime":"20170412030019376","provinceCode":"100"}',
    '{"serviceName":"RECHARGENOTIFYREQ","bussinessRst":"0000","chargefee":"2000.50","requestId":"20170412030059999002","receiveNotifyTime":"20170412030100499","provinceCode":"100"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"9999","chargefee":"5000","requestId":"20170412030030000003","receiveNotifyTime":"20170412030040000","provinceCode":"200"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":3000,"requestId":"20170412030200000004","receiveNotifyTime":"20170412030204000","provinceCode":"210","extra":{"a":1}}',
    '{"serviceName":"otherReq","bussinessRst":"0000","chargefee":"9000","requestId":"20170412030210000005","receiveNotifyTime":"20170412030211000","provinceCode":"100"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0001","requestId":"201704120400","provinceCode":"100"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"500","requestId":"20170412235959500007","receiveNotifyTime":"20170413000000500","provinceCode":"999"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"100","requestId":"20170413000000000008","receiveNotifyTime":"20170412235959800","provinceCode":"200"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"1000","requestId":"20170412030017876001","receiveNotifyTime":"20170412030019376","provinceCode":"100"}',
]

# A made-up province dimension for the golden records (unicode names on purpose).
GOLDEN_PROVINCES = [("100", "北京"), ("200", "广东"), ("210", "上海"), ("220", "天津")]

BASE_TS = dt.datetime(2017, 4, 12, 3, 0, 30)

MESSAGE_DDL = "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string"


def messages(spark: SparkSession, values, topic: str = "topup-notify", partition: int = 0,
             first_offset: int = 100, times=None) -> DataFrame:
    rows = []
    for i, v in enumerate(values):
        ts = times[i] if times else BASE_TS + dt.timedelta(seconds=i)
        rows.append((topic, partition, first_offset + i, ts, v))
    return spark.createDataFrame(rows, MESSAGE_DDL)


def golden_messages(spark: SparkSession) -> DataFrame:
    """The golden lines at consecutive offsets, plus a whole-row copy of line 3."""
    log = messages(spark, GOLDEN_LINES)
    return log.unionByName(log.where("kafka_offset = 102"))


def write_tables(spark: SparkSession, folder: str, log: DataFrame, provinces=GOLDEN_PROVINCES) -> str:
    """Write a table folder (notify_log, province_names) the jobs can read."""
    os.makedirs(folder, exist_ok=True)
    log.withColumn("msg_key", log["value"].substr(0, 0)).select(
        "topic", "kafka_partition", "kafka_offset", "kafka_ts", "msg_key", "value"
    ).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "notify_log.parquet"))
    spark.createDataFrame(provinces, "province_code string, name string").coalesce(1).write.mode(
        "overwrite"
    ).parquet(os.path.join(folder, "province_names.parquet"))
    return folder
