SELECT
    line_id,
    malformed,
    CASE WHEN started IS NOT NULL THEN day END AS day,
    servicename AS serviceName,
    interfacrst AS interFacRst,
    bussinessrst AS bussinessRst,
    provincecode AS provinceCode,
    requestid AS requestId,
    receivenotifytime AS receiveNotifyTime,
    fee AS chargefee,
    orderid AS orderId,
    channelcode AS channelCode,
    clientip AS clientIp,
    sysid AS sysId,
    CASE WHEN regexp_full_match(prodcnt, '[+-]?[0-9]+') THEN try_cast(prodcnt AS INTEGER) END AS prodCnt,
    price AS shouldfee,
    startreqtime AS startReqTime,
    endreqtime AS endReqTime
FROM screened
WHERE origin = 'lines'
